"""DataFrame transformations used to build the jobs.

``joins``, ``ranking``, ``quantiles``, ``keyed``, ``pairs`` and ``overlap`` work on any table and are designed
for heavily skewed keys. The other modules are specific to the store's tables.
"""
