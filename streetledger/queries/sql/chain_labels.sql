SELECT pair.*, label.short_label, label.full_label, label.bare_label
FROM ${hierarchy_closure} pair
JOIN ${object_labels} label ON label.objectid = pair.ancestor_id
