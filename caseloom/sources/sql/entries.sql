-- Every value once, with its code and its reading as a decimal and as a whole number.
SELECT *,
       CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?[0-9]{1,9}(\.[0-9]{1,6})?')
            THEN TRY_CAST(trim(value, ' ') AS DECIMAL(18, 6)) END AS amount,
       CASE WHEN NOT contains(value, '.') THEN amount::BIGINT END AS whole
FROM (SELECT DISTINCT * FROM trackedentitydatavalue) LEFT JOIN dataelement USING (dataelementid)
