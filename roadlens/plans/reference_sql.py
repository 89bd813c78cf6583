"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names. The tests run them in DuckDB and compare the results
with the Spark jobs; the SQL is written independently of the Spark code
(plain CTEs, no shared helpers beyond the staging CTE below).
"""

from __future__ import annotations

# Unicode-aware trim: white space and separator characters at either end.
_TRIM = r"regexp_replace({c}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def _clean(c: str) -> str:
    return f"nullif({_TRIM.format(c=c)}, '')"


def _flag(c: str) -> str:
    v = f"upper({_TRIM.format(c=c)})"
    return f"case when {v} = 'Y' then true when {v} = 'N' then false end"


_STAGED_COLUMNS = ",\n        ".join(
    [
        f"{_clean('crash_record_id')} as crash_record_id",
        "try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') as crash_datetime",
        "posted_speed_limit",
        f"{_clean('traffic_control_device')} as traffic_control_device",
        f"{_clean('weather_condition')} as weather_condition",
        f"{_clean('lighting_condition')} as lighting_condition",
        f"{_clean('trafficway_type')} as trafficway_type",
        f"{_flag('intersection_related_i')} as intersection_related_flag",
        f"{_flag('hit_and_run_i')} as hit_and_run_flag",
        f"{_clean('street_name')} as street_name",
        "beat_of_occurrence",
        "num_units as unit_count",
        "crash_month",
        f"{_clean('most_severe_injury')} as most_severe_injury",
        "injuries_total",
        "injuries_fatal",
        "crash_hour",
        "crash_day_of_week",
        "case when latitude = 0 and longitude = 0 then null else latitude end as latitude",
        "case when latitude = 0 and longitude = 0 then null else longitude end as longitude",
    ]
)

STAGED_CTE = f"""
with typed as (
    select
        {_STAGED_COLUMNS}
    from crash_reports
),
staged as (
    select *,
        cast(crash_datetime as date) as crash_date,
        coalesce(injuries_total, 0) > 0 as is_injury_crash,
        coalesce(injuries_fatal, 0) > 0 as is_fatal_crash,
        coalesce(weather_condition, 'Unknown') as weather_label,
        coalesce(lighting_condition, 'Unknown') as lighting_label,
        coalesce(most_severe_injury, 'Unknown') as severity_label
    from typed
),
star as (
    select *,
        year(crash_date) as year,
        case
            when lower(weather_label) like '%clear%' then 'Clear'
            when lower(weather_label) like '%rain%' or lower(weather_label) like '%drizzle%' then 'Rain'
            when lower(weather_label) like '%snow%' or lower(weather_label) like '%sleet%' then 'Snow or ice'
            when lower(weather_label) like '%fog%' or lower(weather_label) like '%haze%'
                 or lower(weather_label) like '%smoke%' then 'Reduced visibility'
            when lower(weather_label) like '%cloud%' or lower(weather_label) like '%overcast%' then 'Cloudy or overcast'
            when lower(weather_label) like '%wind%' then 'Windy'
            when lower(weather_label) like '%blowing%' then 'Blowing particles'
            else 'Other or unknown' end as weather_group,
        case
            when lower(lighting_label) like '%daylight%' then 'Daylight'
            when lower(lighting_label) like '%dawn%' or lower(lighting_label) like '%dusk%' then 'Dawn or dusk'
            when lower(lighting_label) like '%dark%' then 'Darkness'
            else 'Other or unknown' end as lighting_group,
        case
            when lower(severity_label) like '%fatal%' then 'Fatal injury'
            when lower(severity_label) like '%nonincapacitating%' then 'Non-incapacitating injury'
            when lower(severity_label) like '%incapacitating%' then 'Incapacitating injury'
            when lower(severity_label) like '%reported%' or lower(severity_label) like '%evident%' then 'Reported injury'
            when lower(severity_label) like '%no indication%' then 'No injury indicated'
            else 'Other or unknown' end as severity_group,
        coalesce(latitude between 41.60 and 42.10 and longitude between -88.00 and -87.40, false) as mapped
    from staged
)
"""


def _key(namespace: str, label: str) -> str:
    return f"cast(('0x' || substr(md5('{namespace}|' || {label}), 1, 15)) as bigint)"


MART_RISK_FACTORS_SQL = STAGED_CTE + f"""
select
    {_key('weather', 'weather_label')} as weather_key, weather_label as weather_condition, any_value(weather_group) as weather_group,
    {_key('lighting', 'lighting_label')} as lighting_key, lighting_label as lighting_condition, any_value(lighting_group) as lighting_group,
    count(*) as crash_count,
    count(*) filter (where is_injury_crash) as injury_crash_count,
    count(*) filter (where is_fatal_crash) as fatal_crash_count,
    sum(coalesce(injuries_total, 0)) as total_injuries,
    sum(coalesce(injuries_fatal, 0)) as total_fatal_injuries,
    avg(posted_speed_limit) as average_posted_speed_limit,
    avg(unit_count) as average_units_per_crash,
    (count(*) filter (where is_injury_crash)) / count(*) as injury_crash_rate,
    (count(*) filter (where is_fatal_crash)) / count(*) as fatal_crash_rate
from star
group by weather_label, lighting_label
"""

MART_SEVERITY_SUMMARY_SQL = STAGED_CTE + f"""
select
    {_key('severity', 'severity_label')} as severity_key, severity_label, any_value(severity_group) as severity_group,
    count(*) as crash_count,
    count(*) / (select count(*) from star) as crash_share,
    sum(coalesce(injuries_total, 0)) as total_injuries,
    sum(coalesce(injuries_fatal, 0)) as total_fatal_injuries
from star
group by severity_label
"""

MART_CRASHES_DAILY_SQL = STAGED_CTE + """
select
    cast(strftime(crash_date, '%Y%m%d') as bigint) as date_key,
    crash_date as full_date,
    year(crash_date) as year, quarter(crash_date) as quarter, month(crash_date) as month,
    monthname(crash_date) as month_name,
    cast(strftime(crash_date, '%U') as bigint) as week_of_year,
    dayofweek(crash_date) + 1 as day_of_week,
    dayname(crash_date) as day_name,
    dayofweek(crash_date) in (0, 6) as is_weekend,
    count(*) as crash_count,
    count(*) filter (where is_injury_crash) as injury_crash_count,
    count(*) filter (where is_fatal_crash) as fatal_crash_count,
    sum(coalesce(injuries_total, 0)) as total_injuries,
    sum(coalesce(injuries_fatal, 0)) as total_fatal_injuries,
    avg(posted_speed_limit) as average_posted_speed_limit,
    avg(unit_count) as average_units_per_crash
from star
where crash_date is not null
group by crash_date
"""

DIM_WEATHER_SQL = STAGED_CTE + f"""
select distinct {_key('weather', 'weather_label')} as weather_key, weather_label as weather_condition, weather_group
from star
"""

DIM_SEVERITY_SQL = STAGED_CTE + f"""
select distinct
    {_key('severity', 'severity_label')} as severity_key, severity_label, severity_group,
    case severity_group when 'Fatal injury' then 1 when 'Non-incapacitating injury' then 3
        when 'Incapacitating injury' then 2 when 'Reported injury' then 4
        when 'No injury indicated' then 5 else 99 end as severity_rank,
    lower(severity_label) like '%fatal%' as is_fatal_severity,
    not (lower(severity_label) like '%no indication%' or lower(severity_label) like '%unknown%') as is_injury_severity
from star
"""

DASHBOARD_MEASURES_SQL = STAGED_CTE + """
select
    year, weather_group, lighting_group, severity_group,
    count(*) as total_crashes,
    sum(coalesce(injuries_total, 0)) as total_injuries,
    sum(coalesce(injuries_fatal, 0)) as total_fatal_injuries,
    count(*) filter (where is_injury_crash) as injury_crashes,
    count(*) filter (where is_fatal_crash) as fatal_crashes,
    (count(*) filter (where is_injury_crash)) / count(*) as injury_rate,
    (count(*) filter (where is_fatal_crash)) / count(*) as fatality_rate,
    sum(coalesce(injuries_total, 0)) / count(*) as average_injuries_per_crash,
    count(*) filter (where severity_group in ('Fatal injury', 'Incapacitating injury')) as severe_or_fatal_crashes,
    (count(*) filter (where severity_group in ('Fatal injury', 'Incapacitating injury'))) / count(*) as severe_or_fatal_rate,
    count(*) filter (where mapped) as mapped_crashes,
    count(*) filter (where mapped and is_injury_crash) as mapped_injury_crashes,
    count(*) filter (where mapped and is_fatal_crash) as mapped_fatal_crashes,
    (count(*) filter (where mapped and is_injury_crash)) / nullif(count(*) filter (where mapped), 0) as mapped_injury_rate,
    (count(*) filter (where mapped and is_fatal_crash)) / nullif(count(*) filter (where mapped), 0) as mapped_fatality_rate,
    (count(*) filter (where mapped)) / count(*) as coordinate_coverage
from star
group by year, weather_group, lighting_group, severity_group
"""

WEATHER_LIGHTING_MATRIX_SQL = STAGED_CTE + """
select weather_group, lighting_group,
    grouping(weather_group) = 1 as is_total_weather,
    grouping(lighting_group) = 1 as is_total_lighting,
    count(*) as total_crashes
from star
group by cube (weather_group, lighting_group)
"""

GRID_HOTSPOTS_SQL = STAGED_CTE + """
select
    printf('%.2f|%.2f', round(latitude, 2), round(longitude, 2)) as geo_grid_id,
    round(latitude, 2) as grid_latitude, round(longitude, 2) as grid_longitude,
    count(*) as mapped_crashes,
    count(*) filter (where is_injury_crash) as mapped_injury_crashes,
    count(*) filter (where is_fatal_crash) as mapped_fatal_crashes,
    (count(*) filter (where is_injury_crash)) / count(*) as mapped_injury_rate,
    (count(*) filter (where is_fatal_crash)) / count(*) as mapped_fatality_rate
from star
where mapped
group by 1, 2, 3
"""

WEEKDAY_HOUR_CROSSTAB_SQL = STAGED_CTE + """
select d.d as crash_day_of_week, h.h as crash_hour, count(s.crash_hour) as crash_count
from range(1, 8) d(d)
cross join range(0, 24) h(h)
left join star s on s.crash_day_of_week = d.d and s.crash_hour = h.h
group by 1, 2
"""

RISK_COMPARISON_SQL = STAGED_CTE + """
, feats as (
    select
        coalesce(weather_label in ('RAIN', 'SNOW', 'FREEZING RAIN/DRIZZLE', 'SLEET/HAIL', 'BLOWING SNOW'), false) as is_bad_weather,
        coalesce(lighting_label in ('DARKNESS', 'DARKNESS, LIGHTED ROAD'), false) as is_dark,
        coalesce(posted_speed_limit > 40, false) as high_speed,
        coalesce(crash_day_of_week in (1, 7), false) as is_weekend,
        coalesce(injuries_total, 0) > 0 as has_injury,
        coalesce(injuries_fatal, 0) > 0 as is_fatal,
        severity_label in ('INCAPACITATING INJURY', 'FATAL') as is_severe
    from star
),
pairs as (
    select 'is_bad_weather' as factor, 'has_injury' as outcome, is_bad_weather as f, has_injury as o from feats
    union all select 'is_dark', 'is_severe', is_dark, is_severe from feats
    union all select 'high_speed', 'is_fatal', high_speed, is_fatal from feats
    union all select 'is_weekend', 'has_injury', is_weekend, has_injury from feats
),
counts as (
    select factor, outcome,
        count(*) filter (where f and o) as a, count(*) filter (where f and not o) as b,
        count(*) filter (where not f and o) as c, count(*) filter (where not f and not o) as d
    from pairs group by factor, outcome
)
select factor, outcome, a, b, c, d,
    a / nullif(a + b, 0) as risk_exposed,
    c / nullif(c + d, 0) as risk_unexposed,
    a / nullif(a + b, 0) - c / nullif(c + d, 0) as risk_difference,
    (a / nullif(a + b, 0)) / nullif(c / nullif(c + d, 0), 0) as relative_risk,
    (a * d) / nullif(b * c, 0) as odds_ratio
from counts
"""

DESCRIBE_NUMERIC_SQL = STAGED_CTE + """
, cols as (
    select 'crash_hour' as column_name, cast(crash_hour as double) as v from star
    union all select 'crash_day_of_week', crash_day_of_week from star
    union all select 'crash_month', crash_month from star
    union all select 'injuries_total', coalesce(injuries_total, 0) from star
    union all select 'injuries_fatal', coalesce(injuries_fatal, 0) from star
)
select column_name, count(v) as count, avg(v) as mean, stddev_samp(v) as std, min(v) as min,
    quantile_cont(v, 0.25) as p25, quantile_cont(v, 0.5) as p50, quantile_cont(v, 0.75) as p75, max(v) as max
from cols group by column_name
"""

DUPLICATE_CRASH_IDS_SQL = STAGED_CTE + """
select crash_record_id, count(*) as occurrences
from staged where crash_record_id is not null
group by crash_record_id having count(*) > 1
"""

TOP_MAPPED_STREETS_SQL = STAGED_CTE + """
, per_key as (
    select upper(street_name) as street_name, count(*) as total_crashes,
        count(*) filter (where mapped) as mapped_crashes,
        count(*) filter (where mapped and is_injury_crash) as mapped_injury_crashes,
        count(*) filter (where mapped and is_fatal_crash) as mapped_fatal_crashes
    from star group by 1
),
ranked as (select *, rank() over (order by total_crashes desc) as r from per_key)
select street_name, total_crashes, mapped_crashes, mapped_injury_crashes, mapped_fatal_crashes,
    mapped_injury_crashes / nullif(mapped_crashes, 0) as mapped_injury_rate,
    mapped_fatal_crashes / nullif(mapped_crashes, 0) as mapped_fatality_rate
from ranked where r <= 10
"""

CRASHES_BY_YEAR_SQL = STAGED_CTE + """
select year, count(*) as total_crashes from star where year is not null group by year
"""

_FEATURES_CTE = STAGED_CTE + """
, features as (
    select *,
        coalesce(crash_day_of_week in (1, 7), false) as is_weekend,
        coalesce(crash_hour between 7 and 9 or crash_hour between 16 and 18, false) as is_rush_hour,
        coalesce(intersection_related_flag, false) as is_intersection,
        coalesce(hit_and_run_flag, false) as is_hit_and_run,
        lighting_label in ('DARKNESS', 'DARKNESS, LIGHTED ROAD') as is_dark,
        weather_label in ('RAIN', 'SNOW', 'FREEZING RAIN/DRIZZLE', 'SLEET/HAIL', 'BLOWING SNOW') as is_bad_weather,
        coalesce(posted_speed_limit > 40, false) as high_speed,
        coalesce(injuries_total, 0) > 0 as has_injury,
        coalesce(injuries_fatal, 0) > 0 as is_fatal,
        severity_label in ('INCAPACITATING INJURY', 'FATAL') as is_severe,
        weather_label not in ('UNKNOWN', 'Unknown', 'OTHER', 'Other')
            and lighting_label not in ('UNKNOWN', 'Unknown') as in_scope,
        coalesce(latitude between 41 and 43 and longitude between -88 and -87, false) as in_geo
    from star
)
"""

ANALYSIS_FLAG_COUNTS_SQL = _FEATURES_CTE + """
select flag, true_count from (
    select
        count(*) filter (where is_weekend) as is_weekend,
        count(*) filter (where is_rush_hour) as is_rush_hour,
        count(*) filter (where is_intersection) as is_intersection,
        count(*) filter (where is_hit_and_run) as is_hit_and_run,
        count(*) filter (where is_dark) as is_dark,
        count(*) filter (where is_bad_weather) as is_bad_weather,
        count(*) filter (where high_speed) as high_speed,
        count(*) filter (where has_injury) as has_injury,
        count(*) filter (where is_fatal) as is_fatal,
        count(*) filter (where is_severe) as is_severe
    from features
) unpivot (true_count for flag in (is_weekend, is_rush_hour, is_intersection, is_hit_and_run, is_dark,
    is_bad_weather, high_speed, has_injury, is_fatal, is_severe))
"""

ANNUAL_SUMMARY_SQL = _FEATURES_CTE + """
select year(crash_datetime) as year,
    count(crash_record_id) as crashes,
    count(*) filter (where has_injury) as injury_crashes,
    count(*) filter (where is_severe) as severe_crashes,
    count(*) filter (where is_fatal) as fatal_crashes,
    100.0 * (count(*) filter (where has_injury)) / nullif(count(crash_record_id), 0) as injury_pct,
    100.0 * (count(*) filter (where is_severe)) / nullif(count(crash_record_id), 0) as severe_pct,
    100.0 * (count(*) filter (where is_fatal)) / nullif(count(crash_record_id), 0) as fatal_pct
from features where crash_datetime is not null
group by 1
"""

STREET_SUMMARY_SQL = _FEATURES_CTE + """
, streets as (
    select upper(regexp_replace(street_name, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) as street, *
    from features where in_geo
)
select street as street_name,
    count(crash_record_id) as crashes,
    100.0 * avg(case when has_injury then 1 else 0 end) as injury_pct,
    100.0 * avg(case when is_severe then 1 else 0 end) as severe_pct,
    100.0 * avg(case when is_fatal then 1 else 0 end) as fatal_pct
from streets
where street is not null and street <> '' and street not in ('UNKNOWN', 'NOT REPORTED', 'NOT APPLICABLE')
group by street
"""

GEO_COVERAGE_SQL = _FEATURES_CTE + """
select count(*) as total_rows,
    count(*) filter (where in_geo) as geo_rows,
    100.0 * (count(*) filter (where in_geo)) / count(*) as coverage_pct,
    count(*) filter (where in_geo and street_name is not null) as geo_rows_with_street,
    count(*) filter (where in_geo and beat_of_occurrence is not null) as geo_rows_with_beat
from features
"""

RAIN_DARKNESS_JOINT_PROBABILITY_SQL = _FEATURES_CTE + """
select count(*) as rows,
    count(*) filter (where weather_label = 'RAIN' and is_dark) as both_rows,
    (count(*) filter (where weather_label = 'RAIN' and is_dark)) / nullif(count(*), 0) as probability
from features where in_scope
"""

CENTRAL_TENDENCY_SQL = _FEATURES_CTE + """
, cols as (
    select 'crash_hour' as column_name, cast(crash_hour as double) as v from features
    union all select 'posted_speed_limit', posted_speed_limit from features
    union all select 'injuries_total', coalesce(injuries_total, 0) from features
    union all select 'injuries_fatal', coalesce(injuries_fatal, 0) from features
),
modes as (
    select column_name, v as mode from (
        select column_name, v, row_number() over (partition by column_name order by count(*) desc, v) as r
        from cols where v is not null group by column_name, v
    ) where r = 1
)
select c.column_name, avg(v) as mean, quantile_cont(v, 0.5) as median, any_value(m.mode) as mode,
    stddev_samp(v) as std
from cols c join modes m using (column_name)
group by c.column_name
"""

CRASHES_YOY_SQL = STAGED_CTE + """
, dates as (select distinct crash_date as d, year(crash_date) as y from star where crash_date is not null),
daily as (select crash_date as d, count(*) as n from star where crash_date is not null group by 1),
cur as (select dates.y, coalesce(sum(daily.n), 0) as c from dates left join daily using (d) group by 1),
prior_dates as (
    select distinct y, cast(dates.d - interval 12 month as date) as pd from dates
),
kept as (select p.y, p.pd from prior_dates p where p.pd in (select d from dates)),
pri as (select k.y, coalesce(sum(daily.n), 0) as p from kept k left join daily on daily.d = k.pd group by 1)
select cur.y as year, cur.c as current_crashes, coalesce(pri.p, 0) as prior_crashes,
    (cur.c - coalesce(pri.p, 0)) / nullif(coalesce(pri.p, 0), 0) as crashes_yoy
from cur left join pri using (y)
"""

INJURY_RATE_BY_WEATHER_SQL = STAGED_CTE + """
, visible as (select * from star where weather_group <> 'Blowing particles'),
overall as (
    select (count(*) filter (where is_injury_crash)) / count(*) as ir,
           (count(*) filter (where is_fatal_crash)) / count(*) as fr
    from star
)
select weather_group,
    count(*) as total_crashes,
    count(*) filter (where is_injury_crash) as injury_crashes,
    count(*) filter (where is_fatal_crash) as fatal_crashes,
    (count(*) filter (where is_injury_crash)) / count(*) as injury_rate,
    (count(*) filter (where is_fatal_crash)) / count(*) as fatality_rate,
    sum(coalesce(injuries_total, 0)) / count(*) as average_injuries_per_crash,
    count(*) / (select count(*) from visible) as condition_crash_share,
    (count(*) filter (where is_injury_crash)) / count(*) - (select ir from overall) as injury_rate_vs_overall,
    (count(*) filter (where is_fatal_crash)) / count(*) - (select fr from overall) as fatality_rate_vs_overall
from visible group by weather_group
"""

EVENT_PROBABILITIES_SQL = _FEATURES_CTE + """
, counts as (
    select 'rain' as event, count(*) filter (where in_scope and weather_label = 'RAIN') as numerator,
        count(*) filter (where in_scope) as denominator from features
    union all select 'darkness', count(*) filter (where in_scope and is_dark), count(*) filter (where in_scope) from features
    union all select 'peak_hours', count(*) filter (where in_scope and crash_hour between 14 and 18),
        count(*) filter (where in_scope and crash_hour is not null) from features
    union all select 'speed_over_40', count(*) filter (where posted_speed_limit > 40), count(*) from features
    union all select 'speed_over_50', count(*) filter (where posted_speed_limit > 50), count(*) from features
    union all select 'any_injury', count(*) filter (where has_injury), count(*) from features
    union all select 'any_death', count(*) filter (where is_fatal), count(*) from features
    union all select 'incapacitating', count(*) filter (where severity_label = 'INCAPACITATING INJURY'), count(*) from features
)
select event, numerator, denominator, numerator / nullif(denominator, 0) as probability,
    100.0 * numerator / nullif(denominator, 0) as percent
from counts
"""

SEVERITY_MIX_BY_WEATHER_SQL = STAGED_CTE + """
, visible as (select * from star where weather_group not in ('Windy', 'Blowing particles'))
select weather_group, severity_group,
    count(*) as total_crashes,
    count(*) / sum(count(*)) over (partition by weather_group) as share_in_weather,
    count(*) filter (where is_injury_crash) as injury_crashes,
    count(*) filter (where is_fatal_crash) as fatal_crashes,
    (count(*) filter (where is_injury_crash)) / count(*) as injury_rate,
    (count(*) filter (where is_fatal_crash)) / count(*) as fatality_rate,
    (count(*) filter (where severity_group in ('Fatal injury', 'Incapacitating injury'))) / count(*) as severe_or_fatal_rate
from visible group by weather_group, severity_group
"""

MONTHLY_TREND_SQL = STAGED_CTE + """
select cast(date_trunc('month', crash_date) as date) as month_start,
    count(*) as total_crashes,
    count(*) filter (where is_injury_crash) as injury_crashes,
    count(*) filter (where is_fatal_crash) as fatal_crashes,
    (count(*) filter (where is_injury_crash)) / count(*) as injury_rate,
    (count(*) filter (where is_fatal_crash)) / count(*) as fatality_rate
from star where crash_date is not null group by 1
"""

TOP_CATEGORIES_SQL = STAGED_CTE + """
, vals as (
    select 'posted_speed_limit' as column_name, cast(posted_speed_limit as varchar) as value,
        cast(posted_speed_limit as double) as num, 12 as k from star
    union all select 'trafficway_type', trafficway_type, null, 5 from star
    union all select 'traffic_control_device', traffic_control_device, null, 5 from star
),
counts as (
    select column_name, value, num, any_value(k) as k, count(*) as frequency,
        count(*) / sum(count(*)) over (partition by column_name) as share
    from vals group by column_name, value, num
),
ranked as (
    select *, row_number() over (partition by column_name order by frequency desc, num, value) as rank
    from counts where value is not null
)
select column_name, rank, value, frequency, share from ranked where rank <= k
"""

COORDINATE_VIOLATIONS_SQL = STAGED_CTE + """
select crash_record_id, latitude, longitude
from staged
where latitude is not null and longitude is not null
  and (latitude < 41 or latitude > 43 or longitude < -88 or longitude > -87)
"""

TEMPORAL_RANGE_VIOLATIONS_SQL = STAGED_CTE + """
select crash_record_id, crash_hour, crash_day_of_week, crash_month
from staged
where coalesce(crash_hour not between 0 and 23, false)
   or coalesce(crash_day_of_week not between 1 and 7, false)
   or coalesce(crash_month not between 1 and 12, false)
"""

BINARY_FLAG_VIOLATIONS_SQL = """
with flags as (
    select crash_record_id, field_name, field_value from crash_reports
    unpivot include nulls (field_value for field_name in (
        crash_date_est_i as 'CRASH_DATE_EST_I', intersection_related_i as 'INTERSECTION_RELATED_I',
        not_right_of_way_i as 'NOT_RIGHT_OF_WAY_I', hit_and_run_i as 'HIT_AND_RUN_I',
        photos_taken_i as 'PHOTOS_TAKEN_I', statements_taken_i as 'STATEMENTS_TAKEN_I',
        dooring_i as 'DOORING_I', work_zone_i as 'WORK_ZONE_I', workers_present_i as 'WORKERS_PRESENT_I'))
)
select crash_record_id, field_name, field_value from flags
where field_value is not null
  and upper(regexp_replace(field_value, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) not in ('', 'Y', 'N')
"""

RAW_INGESTION_SUMMARY_SQL = """
select
    count(*) as loaded_row_count,
    cast(null as bigint) as expected_row_count,
    cast(null as bigint) as row_count_difference,
    cast(null as boolean) as row_count_matches_expected,
    count(distinct crash_record_id) as distinct_crash_record_ids,
    count(*) filter (where nullif(regexp_replace(crash_record_id, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'), '') is null)
        as null_or_blank_crash_record_ids,
    count(*)
      - count(*) filter (where nullif(regexp_replace(crash_record_id, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'), '') is null)
      - count(distinct nullif(regexp_replace(crash_record_id, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'), ''))
        as duplicate_id_rows_excluding_missing_ids,
    count(*) filter (where crash_hour not between 0 and 23) as invalid_crash_hours,
    count(*) filter (where crash_day_of_week not between 1 and 7) as invalid_days_of_week,
    count(*) filter (where crash_month not between 1 and 12) as invalid_months,
    count(*) filter (where latitude = 0 and longitude = 0) as zero_coordinate_pairs,
    count(*) filter (where latitude is not null and longitude is not null and not (latitude = 0 and longitude = 0)
        and (latitude < 41 or latitude > 43)) as latitude_outside_expected_area,
    count(*) filter (where latitude is not null and longitude is not null and not (latitude = 0 and longitude = 0)
        and (longitude < -88 or longitude > -87)) as longitude_outside_expected_area
from crash_reports
"""

ORACLE_SQL: dict[str, str] = {
    "coordinate_violations": COORDINATE_VIOLATIONS_SQL,
    "temporal_range_violations": TEMPORAL_RANGE_VIOLATIONS_SQL,
    "binary_flag_violations": BINARY_FLAG_VIOLATIONS_SQL,
    "raw_ingestion_summary": RAW_INGESTION_SUMMARY_SQL,
    "severity_mix_by_weather": SEVERITY_MIX_BY_WEATHER_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "crashes_yoy": CRASHES_YOY_SQL,
    "injury_rate_by_weather": INJURY_RATE_BY_WEATHER_SQL,
    "event_probabilities": EVENT_PROBABILITIES_SQL,
    "analysis_flag_counts": ANALYSIS_FLAG_COUNTS_SQL,
    "annual_summary": ANNUAL_SUMMARY_SQL,
    "street_summary": STREET_SUMMARY_SQL,
    "geo_coverage": GEO_COVERAGE_SQL,
    "rain_darkness_joint_probability": RAIN_DARKNESS_JOINT_PROBABILITY_SQL,
    "central_tendency": CENTRAL_TENDENCY_SQL,
    "mart_risk_factors": MART_RISK_FACTORS_SQL,
    "mart_severity_summary": MART_SEVERITY_SUMMARY_SQL,
    "mart_crashes_daily": MART_CRASHES_DAILY_SQL,
    "dim_weather": DIM_WEATHER_SQL,
    "dim_severity": DIM_SEVERITY_SQL,
    "dashboard_measures": DASHBOARD_MEASURES_SQL,
    "weather_lighting_matrix": WEATHER_LIGHTING_MATRIX_SQL,
    "grid_hotspots": GRID_HOTSPOTS_SQL,
    "weekday_hour_crosstab": WEEKDAY_HOUR_CROSSTAB_SQL,
    "risk_comparison": RISK_COMPARISON_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "duplicate_crash_ids": DUPLICATE_CRASH_IDS_SQL,
    "top_mapped_streets": TOP_MAPPED_STREETS_SQL,
    "crashes_by_year": CRASHES_BY_YEAR_SQL,
}
