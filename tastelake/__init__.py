"""tastelake: a PySpark library that turns raw business-review data into a checked
Parquet lake and answers analytical questions over it.

Sub-packages:

* ``sources``   - readers and writers for raw inputs and lake tables
* ``functions`` - ``Column`` helpers (list splitting, timestamps, words, hours)
* ``operators`` - ``DataFrame -> DataFrame`` builders, reports and analytics
* ``plans``     - multi-step jobs that read inputs from a root folder and run an operator
* ``streaming`` - Structured Streaming jobs over the same inputs
"""

__version__ = "0.1.0"
