SELECT source_file, application_number, decision, label AS week, processed_date
FROM ${labelled_register} WHERE application_number = 20481357
