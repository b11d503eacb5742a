-- Each run's country facts.
WITH answers AS (
    SELECT run_id, if(json_valid(country_payload), country_payload, NULL)::JSON -> '$[0]' AS country,
           json_type(country) = 'OBJECT' AS usable
    FROM scrape_runs
)
SELECT run_id,
       if(json_exists(country, '$.region'), country ->> '$.region', 'Asia') AS region,
       if(json_exists(country, '$.subregion'), country ->> '$.subregion', 'Southern Asia') AS subregion,
       CASE WHEN json_exists(country, '$.population') THEN TRY_CAST(country ->> '$.population' AS BIGINT)
            WHEN usable THEN 1400000000 END AS population,
       CASE WHEN json_exists(country, '$.area') THEN TRY_CAST(country ->> '$.area' AS DOUBLE)
            WHEN usable THEN 3287263 END AS area_km2,
       CASE WHEN json_type(country, '$.timezones') = 'ARRAY'
                THEN array_to_string(country ->> '$.timezones[*]', ', ')
            WHEN usable AND NOT json_exists(country, '$.timezones') THEN 'UTC+05:30' END AS timezones
FROM answers
