"""landward: land raw files in a data lake and govern the personal data in them.

Every operator takes and returns Spark DataFrames or Columns. Only small control rows
(schema versions, policy rows) are ever collected to the Spark driver.
"""

__version__ = "0.1.0"
