"""starloom: load snapshots of an operational tourism database into a star-schema warehouse.

The package is a set of DataFrame transformations:

* ``sources``    - declared schemas, snapshot scans with key validation, and the versioned warehouse store.
* ``functions``  - Column-level building blocks: flags, time parts and epochs, string similarity.
* ``operators``  - table-level operators: joins that denormalise the sources, slowly changing dimension
  maintenance, surrogate keys, data-quality rules and repairs, duplicate detection.
* ``plans``      - end-to-end jobs and reports over a directory of source tables.
* ``streaming``  - applying the dimension loads to snapshots that arrive as a stream.
"""

__version__ = "0.1.0"
