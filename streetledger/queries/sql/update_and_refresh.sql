SELECT * FROM ${updated:scoped_objects}
