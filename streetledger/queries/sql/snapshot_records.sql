SELECT * FROM ${sound_records} SEMI JOIN ${newest_full} USING (file_name)
