"""Binary classifiers over named feature columns.

Every estimator takes ``featureCols`` and ``labelCol`` (0/1) and produces a
model whose ``transform`` adds an int ``prediction`` and a double ``score``
(higher means class 1 likelier). Only aggregates whose size depends on the
number of features or on the model size reach the driver.
"""
