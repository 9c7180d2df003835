"""wardbook: a PySpark warehouse and reporting engine for inpatient discharge records.

Raw hospital extracts are cleaned into a star schema (a discharge fact plus county,
facility and payer dimensions), checked for integrity, and summarised into the
tables behind a hospital-utilisation dashboard. Every step is a lazy DataFrame
transformation; the fact is never collected to the driver.
"""

__version__ = "0.1.0"
