"""Aircraft predictive maintenance on Spark.

The library turns sensor files, daily utilization figures and an interruption log into a labelled
table with one row per aircraft and day, trains a decision tree that predicts an unscheduled
interruption within the next days, and scores tables or streams of requests with the saved model.

Every function takes and returns DataFrames (or reads and writes paths given by the caller), so the
work runs on the cluster; nothing is collected to the driver.
"""

KEY = ["aircraftid", "timeid"]
FEATURES = ["flighthours", "flightcycles", "delayedminutes", "sensorvalue"]
KPIS = ["flighthours", "flightcycles", "delayedminutes"]
MATRIX_KEY = KEY + FEATURES
