SELECT
    source_table, file_name,
    count(*) AS total_lines,
    count(*) FILTER (is_header) AS header_lines,
    count(*) FILTER (is_good) AS loaded_rows,
    count(*) FILTER (NOT is_header AND NOT is_good) AS rejected_lines,
    coalesce(sum(len(f) - list_count(f)) FILTER (is_good), 0)::BIGINT AS null_fields
FROM $checked_lines
GROUP BY ALL
