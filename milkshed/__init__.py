"""Milkshed: a Spark warehouse and analytics library for dairy statistics by area and period.

Subpackages, from lowest to highest level:

* ``functions``: column expressions.
* ``sources``: input readers, and table and file writers.
* ``operators``: generic transformations for any entity-by-period data.
* ``plans``: dairy business logic, as DataFrame transformations.
* ``jobs`` and ``streaming``: entry points that take a SparkSession and directory paths.
"""

__version__ = "0.1.0"
