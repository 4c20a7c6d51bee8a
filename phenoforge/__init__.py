"""phenoforge: case/control phenotyping of OMOP-shaped health records on Apache Spark.

The library curates event, vocabulary and person tables, normalises and validates phenotype
definitions, resolves ICD codes and concept hierarchies into concept sets, and classifies every
eligible person as case, control or neither for all definitions in one DataFrame plan.

Entry points:

* ``phenoforge.sources`` reads raw tables, ancestry files and definition files, and writes outputs.
* ``phenoforge.operators`` holds the DataFrame transformations (curation, definitions, concept
  sets, event matching, cohort algebra, reports, audits, hierarchy, estimates).
* ``phenoforge.plans`` composes them into the end-to-end jobs (snapshot build, evaluation,
  sheet conversion, incremental refresh).
* ``phenoforge.streaming`` keeps curated tables and counts current as event feeds stream in.
"""

__version__ = "0.1.0"


def _pickle_code_by_value() -> None:
    # Functions run in Python workers (grouped pandas functions, streaming batch handlers) are
    # shipped with their code, so executors need not have this package installed.
    try:
        from pyspark import cloudpickle
        import sys

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_pickle_code_by_value()
