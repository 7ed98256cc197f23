"""DuckDB SQL for the upload queries."""

from tepalkit.queries.inputs_sql import COLUMNS
from tepalkit.task import MEASUREMENTS

_FIELD = '("([^"]|"")*"|[^",]*)'
_DECIMAL = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_NUMBERS_VALID = " AND ".join(
    f"regexp_full_match(fields[{position}], '({_DECIMAL})?')"
    for position in (1, 2, 3, 4)
)
_NUMBERS = ", ".join(
    f"trim(nullif(fields[{position}], ''))::DOUBLE AS {name}"
    for position, name in enumerate(MEASUREMENTS, start=1)
)

_LINES = f"""
parsed AS (
    SELECT *, CASE WHEN line <> '' AND regexp_full_match(line, '{_FIELD}(,{_FIELD})*') THEN [
        if(starts_with(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)
        FOR raw IN regexp_extract_all(line || ',', '{_FIELD},', 1)
    ] END AS fields
    FROM csv_lines
),
headers AS (
    SELECT file_id, line_no AS header_no, line AS header_line, fields AS names,
           coalesce(fields = {[*MEASUREMENTS, "species"]}, false) AS header_ok
    FROM parsed QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)
),
later AS (
    SELECT *, CASE
        WHEN NOT header_ok THEN 'under_bad_header'
        WHEN line = '' THEN 'blank'
        WHEN line = header_line THEN 'repeated_header'
        WHEN len(fields) IS DISTINCT FROM 5 THEN 'malformed'
        WHEN NOT ({_NUMBERS_VALID}) THEN 'bad_number'
        ELSE 'accepted' END AS verdict
    FROM parsed JOIN headers USING (file_id) WHERE line_no > header_no
)"""

INFERRED_COLUMNS = f"""
WITH {_LINES},
header_fields AS (
    SELECT file_id, generate_subscripts(names, 1)::INTEGER AS column_no, unnest(names) AS column_name FROM headers
),
cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS cell
    FROM later WHERE line <> header_line AND len(fields) = len(names)
)
SELECT file_id, header_fields.column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '{_DECIMAL}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS value_count
FROM header_fields LEFT JOIN cells USING (file_id, column_no) GROUP BY 1, 2, 3
"""

LINE_STATUS_COUNTS = f"""
WITH {_LINES}
SELECT file_id, headers.header_ok,
       count(*) FILTER (verdict = 'under_bad_header') AS under_bad_header,
       count(*) FILTER (verdict = 'blank') AS blank,
       count(*) FILTER (verdict = 'repeated_header') AS repeated_header,
       count(*) FILTER (verdict = 'malformed') AS malformed,
       count(*) FILTER (verdict = 'bad_number') AS bad_number,
       count(*) FILTER (verdict = 'accepted') AS accepted
FROM headers LEFT JOIN later USING (file_id) GROUP BY 1, 2
"""

TYPED_ROWS = f"""
WITH {_LINES}
SELECT file_id, {_NUMBERS}, nullif(fields[5], '') AS species FROM later WHERE verdict = 'accepted'
"""

EXPORTED_FLOWERS = f"SELECT flower_id, {COLUMNS}, species FROM flowers"
