-- Every packet export line with its fields and its header's names. Data lines have a status.
WITH cut AS (
    SELECT file_path, line_no, regexp_replace(line_text, '\r$', '') AS line,
           string_split(line, ',') AS cells
    FROM packet_export_lines
), headed AS (
    SELECT *, first(cells) OVER in_file AS names, row_number() OVER in_file AS place
    FROM cut
    WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no)
), typed AS (
    SELECT *,
           ['frame.len', 'ip.ttl', 'ip.proto', 'tcp.srcport', 'tcp.dstport', 'tcp.len',
            'tcp.window_size', 'tcp.options.mss_val', 'udp.srcport', 'udp.dstport'] AS ints,
           ['frame.number', 'tcp.seq', 'tcp.ack'] AS longs,
           ['frame.time_epoch', 'ip.src', 'ip.dst', 'tcp.flags', 'tcp.options.sack_perm'] AS rest,
           list_transform(ints, lambda n: nullif(cells[list_position(names, n)], '')) AS int_cells,
           list_transform(longs, lambda n: nullif(cells[list_position(names, n)], '')) long_cells
    FROM headed
)
SELECT file_path, line_no, cells, names,
       len(list_filter(ints || longs || rest, lambda n: n NOT IN names)) AS absent,
       CASE WHEN place = 1 THEN NULL
            WHEN line = '' THEN 'empty'
            WHEN len(cells) != len(names) THEN 'wrong_field_count'
            WHEN NOT regexp_full_match(cells[list_position(names, 'frame.time_epoch')],
                                       '(-?[0-9]+(\.[0-9]+)?)?')
              OR len(list_filter(int_cells || long_cells,
                                 lambda c: NOT regexp_full_match(c, '-?[0-9]+(\.0+)?'))) > 0
              OR len(list_filter(int_cells, lambda c: c != '' AND try_cast(c AS INT) IS NULL)) > 0
              OR len(list_filter(long_cells, lambda c: c != '' AND try_cast(c AS INT8) IS NULL)) > 0
            THEN 'bad_number'
            ELSE 'good' END AS status
FROM typed
