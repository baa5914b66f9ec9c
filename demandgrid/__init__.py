"""demandgrid: spatio-temporal taxi demand analytics on Apache Spark.

Trip feeds of several layouts are harmonised, validated and binned into
geohash cells and hourly frames; the resulting demand table feeds a
random-forest forecast. Spatial jobs (cell geometry, adjacency, neighbourhood
roll-ups, Z-order layout and proximity search) work on whole tables.
"""

__version__ = "0.1.0"
