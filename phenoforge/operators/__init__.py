"""DataFrame operators: each takes and returns DataFrames and only adds to the logical plan."""

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = [_HERE, _HERE.parent / "streaming"]


def _sql_file(name: str) -> Path:
    for folder in _FOLDERS:
        if (folder / f"{name}.sql").exists():
            return folder / f"{name}.sql"
    raise KeyError(name)


def sql_check(name: str) -> str:
    """Set-algebra SQL that restates what query ``name`` computes, over the raw tables.

    The text is the shared curated-views prelude followed by the query's own file; it runs in
    engines that read the raw tables as views under their own names.
    """
    return (_HERE / "phenotype_views.sql").read_text() + "\n" + _sql_file(name).read_text()


def sql_check_names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql") if p.stem != "phenotype_views")
