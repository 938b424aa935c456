-- One row per CSV export: station, header shape, encoding marks and accepted / rejected lines.
WITH heads AS (
  SELECT file_name, line,
         regexp_replace(regexp_replace(line, '^﻿', ''), '[\r ]+$', '') AS header_text
  FROM air_csv_lines WHERE line_no = 1),
hf AS (SELECT file_name, header_text, string_split(header_text, ',') AS header_fields FROM heads),
body AS (
  SELECT l.file_name, l.line_no, regexp_replace(l.line, '[\r ]+$', '') AS text, h.header_text, h.header_fields
  FROM air_csv_lines l LEFT JOIN hf h ON h.file_name = l.file_name
  WHERE l.line_no > 1),
parsed AS (
  SELECT *,
         list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                        lambda f: CASE WHEN regexp_full_match(f, '".*"') THEN replace(f[2:-2], '""', '"') ELSE f END)
           AS fields
  FROM body),
typed AS (
  SELECT *,
         list_transform(header_fields, lambda h:
           CASE h WHEN '' THEN 'int' WHEN 'NMHC(GT)' THEN 'int' WHEN 'NOx(GT)' THEN 'int' WHEN 'NO2(GT)' THEN 'int'
                  WHEN 'CO(GT)' THEN 'double' WHEN 'C6H6(GT)' THEN 'double' WHEN 'T' THEN 'double'
                  WHEN 'RH' THEN 'double' WHEN 'AH' THEN 'double' ELSE 'string' END) AS kinds
  FROM parsed),
judged AS (
  SELECT file_name, line_no, fields, header_fields,
         CASE WHEN header_fields IS NULL THEN 'no_header'
              WHEN text = '' THEN 'blank'
              WHEN text = header_text THEN 'header'
              WHEN len(fields) <> len(header_fields) THEN 'field_count'
              WHEN list_bool_or(list_transform(range(1, len(fields) + 1), lambda i:
                     NOT (fields[i] IN ('', 'NA') OR kinds[i] = 'string'
                          OR (kinds[i] = 'int' AND regexp_full_match(fields[i], '[+-]?[0-9]+')
                              AND TRY_CAST(fields[i] AS INTEGER) IS NOT NULL)
                          OR (kinds[i] = 'double'
                              AND regexp_full_match(fields[i], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN')))))
                THEN 'bad_value'
         END AS reason
  FROM typed),
counts AS (
  SELECT file_name, COUNT(*) FILTER (WHERE reason IS NULL) AS n_accepted,
         COUNT(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected
  FROM judged GROUP BY file_name)
SELECT h.file_name, TRY_CAST(regexp_extract(h.file_name, 'station=(\d+)', 1) AS BIGINT) AS station_id,
       string_split(h.header_text, ',')[1] = '' AS has_index_column,
       starts_with(h.line, '﻿') AS has_bom,
       ends_with(h.line, chr(13)) AS has_crlf,
       CAST(1 + COALESCE(c.n_accepted, 0) + COALESCE(c.n_rejected, 0) AS INTEGER) AS n_lines,
       CAST(COALESCE(c.n_accepted, 0) AS INTEGER) AS n_accepted,
       CAST(COALESCE(c.n_rejected, 0) AS INTEGER) AS n_rejected
FROM heads h LEFT JOIN counts c ON c.file_name = h.file_name;
