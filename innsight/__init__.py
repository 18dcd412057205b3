"""innsight: a Spark-native dimensional warehouse for hotel bookings.

The package turns raw extracts of a hotel chain's operational database into a
star schema (four dimensions, a calendar and two facts), keeps it current with
type 1 and type 2 slowly changing dimensions and repeatable incremental fact
loads, audits and reconciles it against its sources, and answers the
management reports built on it.

Layout:

* ``sources``   -- declared source and warehouse schemas, extract snapshots,
                   versioned warehouse storage.
* ``functions`` -- column expressions shared by the jobs (calendar fields,
                   label formatting, exact lead times).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks: keys, calendar,
                   dimensions, SCD merges, facts, audits, reports, insights,
                   change capture and source generation.
* ``plans``     -- the load pipelines and the job catalogue that wires them to
                   a folder of source tables.
* ``streaming`` -- Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
