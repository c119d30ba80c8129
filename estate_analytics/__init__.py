"""Real-estate analytics on Spark, over an agency's demand, listing and document stores.

Every report and job is a function of ``(spark, source)`` that returns a DataFrame. Jobs also take
an ``output`` folder for the tables, exports and models that they write.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
