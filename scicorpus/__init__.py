"""Spark jobs that turn open-access scientific article archives into a clean,
deduplicated text corpus.

The package is a set of ``DataFrame -> DataFrame`` operators plus end-to-end jobs:

* ``sources``   - archive members, file lists (manifests) and published JSONL shards.
* ``functions`` - column expressions and small per-row helpers (XML walking, JSON
  line checks, bit-parallel edit distance) used inside Spark tasks.
* ``operators`` - selection, extraction, sharding, near-duplicate removal, clustering.
* ``plans``     - whole jobs that read tables from a folder and write their outputs.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
