"""emporia: an online-shop ELT and analytics engine on Spark DataFrames.

Raw users, products, orders and clickstream events are validated against
declarative rules, merged into keyed staging tables, modelled as a star schema with
a type 2 user dimension, and aggregated into sales, category, product, customer and
active-user marts, in batch or as a stream.
"""
