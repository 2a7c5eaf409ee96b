SELECT objectid, levelid, short_word, full_word FROM ${type_uses} WHERE slot = 0
