"""The revenue model, from staging views to the four marts.

Functions named after a view or mart take `(spark, data_dir)` and publish it. The others are
DataFrame transformations that the incremental and streaming jobs reuse.
"""
