-- The measures of the carrier report, over a group of flights.
{
    'flights': count(*),
    'min_arr_delay': min(arr_delay),
    'max_arr_delay': max(arr_delay),
    'avg_arr_delay': round(avg(arr_delay)::DECIMAL(38, 11), 2)::DOUBLE,
    'cancellation_rate': round(avg(cancelled)::DECIMAL(38, 13), 4)::DOUBLE,
    'active_months': array_to_string(list_sort(list(DISTINCT month)), '|')
}
