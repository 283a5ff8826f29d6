"""loanrisk: loan-default analytics on Spark DataFrames and MLlib.

Subpackages:

* ``sources``   - table readers, CSV import/export, prediction and metric sinks.
* ``functions`` - column expressions that clean loan fields (tenure, grade, dates, ratios).
* ``operators`` - fitted transforms, metrics, ordinals, folds and learners.
* ``plans``     - workflows and the runnable jobs built from the operators.
* ``streaming`` - scoring of arriving loans with a saved model.
"""

__version__ = "0.1.0"
