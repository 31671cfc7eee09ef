SELECT src_file, line_no, value FROM behavior_lines
