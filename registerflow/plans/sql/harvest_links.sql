SELECT page_id, pos, href, abs_url, file_name FROM ${page_links}
