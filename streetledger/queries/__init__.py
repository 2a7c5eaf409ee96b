"""Predefined reports and job runs over a dataset (see `streetledger.sources.dataset`).

Every public function takes a session and the dataset's folder and returns a DataFrame. The dataset
is never modified: all query output is written to the application's scratch folder.
"""

from datetime import date

# Default as-of date on which parameters must be valid.
AS_OF = date(2025, 4, 1)
