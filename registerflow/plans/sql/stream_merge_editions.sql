SELECT application_number, source_file, decision FROM ${merge_corrected_files} WHERE action != 'deleted'
