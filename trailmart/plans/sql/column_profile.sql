-- One row that describes each column of the table named profiled, under that column's name.
SELECT {
    kind: typeof(any_value(COLUMNS(*))),
    row_cnt: count(*),
    null_cnt: count(*) - count(COLUMNS(*))
}
FROM profiled
