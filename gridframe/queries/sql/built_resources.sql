-- One listed row per name, with its first capacity row.
WITH named AS (
    SELECT * FROM listed_resource_rows WHERE resource IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY case_id, resource
        ORDER BY list_position(['thermal', 'vre', 'must_run', 'hydro', 'storage'], kind), row_idx) = 1
), built AS (
    SELECT case_id, resource, if(isfinite(endcap), endcap, NULL) AS capacity_mw,
           if(isfinite(endenergycap), endenergycap, NULL) AS energy_mwh
    FROM capacity_rows QUALIFY row_number() OVER (PARTITION BY case_id, resource ORDER BY row_idx) = 1
)
SELECT * FROM named LEFT JOIN built USING (case_id, resource)
