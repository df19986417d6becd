"""DataFrame-to-DataFrame transformations.

An edge table has the columns `src` and `dst`, a vertex table has `id`, and a clustering (also called an
assignment) has `id` and `cluster_id`. All of them are 64-bit integers. Where a function takes `by`, or a
`Graph` created with `by`, those columns are grouping keys that identify separate graphs processed together.
"""
