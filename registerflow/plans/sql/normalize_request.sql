SELECT request_id, status, application_number FROM ${classified_requests}
