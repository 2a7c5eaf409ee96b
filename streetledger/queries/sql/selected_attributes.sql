SELECT * FROM ${xml_attributes} JOIN ${select_members} USING (file_name, member)
