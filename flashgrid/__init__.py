"""flashgrid: lightning-imager observations as Spark DataFrame jobs.

The package turns decoded Lightning Imager product granules (flashes, groups,
events in flashes and raw event chunks) into parallax- and light-travel-time
corrected tables, and grids, summarises and audits them.  Every operator is a
``DataFrame -> DataFrame`` transformation built from Spark SQL expressions, so a
whole month of data runs as one lazily planned job.

Sub-packages:

* ``functions``  - column expressions (times, cells, geometry, NaN handling)
* ``sources``    - table readers, granule catalogs, archives, the corrected store
* ``operators``  - flattening, filters, look-up tables, regridding, correction,
                   aggregation and data-quality operators
* ``plans``      - end-to-end jobs that read the input tables and return results
* ``streaming``  - incremental ingest with Structured Streaming
"""

__version__ = "0.1.0"
