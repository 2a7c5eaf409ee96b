"""DataFrame transformations.

Most are lazy. Those that traverse the hierarchy or reuse an expensive result run their first jobs
eagerly and materialize the results in scratch tables (see `streetledger.plans.scratch`).
"""
