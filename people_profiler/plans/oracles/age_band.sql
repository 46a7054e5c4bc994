SELECT dataset, aadhaar_id, age,
       CASE WHEN age > 0 AND age <= 100 THEN CAST(ceil(age / 20.0) AS INTEGER) - 1 END AS band_index,
       CASE WHEN age > 0 AND age <= 100
            THEN ['(0, 20]', '(20, 40]', '(40, 60]', '(60, 80]', '(80, 100]'][CAST(ceil(age / 20.0) AS INTEGER)] END
         AS age_band
FROM person_records
