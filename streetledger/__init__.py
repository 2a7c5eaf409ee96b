"""Streetledger maintains and queries a versioned, hierarchical address registry on Spark."""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())
