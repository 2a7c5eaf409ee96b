"""Jobs that update a store and publish tables from it."""
