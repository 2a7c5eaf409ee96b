WITH words AS (SELECT objectid, slot, [short_word, full_word, NULL] AS forms FROM ${type_uses}),
labelled AS (
    SELECT node.objectid, node.levelid, list_transform([1, 2, 3], lambda form: coalesce(
        odd.label,
        nullif(array_to_string(list_filter(
            if(node.levelid <= 3,
                [title, main.forms[form]],
                [main.forms[form], title, one.forms[form], addnum1, two.forms[form], addnum2]),
            lambda piece: piece <> ''), ' '), ''))) AS labels
    FROM ${detailed_nodes} node
    LEFT JOIN ${unknown_level_labels} odd ON odd.objectid = node.objectid
    LEFT JOIN words main ON main.objectid = node.objectid AND main.slot = 0
    LEFT JOIN words one ON one.objectid = node.objectid AND one.slot = 1
    LEFT JOIN words two ON two.objectid = node.objectid AND two.slot = 2
)
SELECT objectid, levelid, labels[1] AS short_label, labels[2] AS full_label, labels[3] AS bare_label
FROM labelled
