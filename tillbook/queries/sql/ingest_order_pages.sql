SELECT * EXCLUDE (pull_id, range_start, record_no, page_id) FROM {stream_ingest_pages}
