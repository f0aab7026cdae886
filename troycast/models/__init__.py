"""Train, save and apply models that predict next month's log return.

Row-level data stays in Spark. Only fixed-size aggregates (moments, histograms) and the models
themselves are collected to the driver.
"""
