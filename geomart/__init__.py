"""geomart: marketplace analytics with a geographic dimension, built on Spark.

The package loads the raw extracts of an online marketplace (postal-zone
locations, buyers, sellers, products, orders, items, payments, reviews and
price-change batches), cleans them into a keyed model, audits the declared
keys, and answers analytical, geospatial and update workloads as Spark jobs.

Subpackages:

* ``sources``   - table registry, declared model, typed loads, CSV extracts, safe sinks
* ``functions`` - column expressions: money arithmetic, points and distances, text keys
* ``operators`` - reusable DataFrame operators: serial ids, keep-first, orphans,
                  key audits, rollups, ordered update batches, spatial joins
* ``plans``     - the marketplace jobs built from those operators
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
