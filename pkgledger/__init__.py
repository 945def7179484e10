"""pkgledger: fleet-scale package catalog reconciliation on Apache Spark.

Catalogs list approved build recipes pinned at locked git revisions; hosts follow
one catalog, build its packages into a local repository and install them.  This
library turns tables describing that fleet into reports and plans (what is
approved, what has drifted, what every host must build, install or remove) as
ordinary Spark DataFrames.  It never fetches, compiles or installs anything.

Layout:

* ``tables``     - declared schemas and loaders for the input tables
* ``functions``  - column expressions shared by the jobs (text fields, versions,
                   approvals, file names, sources)
* ``sources``    - readers for raw dumps and files, and snapshot writers
* ``operators``  - catalog, recipe, drift, build, fleet and graph operators
* ``plans``      - composed add / update / build / install / remove plans
* ``streaming``  - Structured Streaming replicas and windowed counters
* ``jobs``       - one function per named job, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
