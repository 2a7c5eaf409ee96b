SELECT file_name, member, record_no, attribute, value FROM ${selected_attributes}
