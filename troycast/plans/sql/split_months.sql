-- uses: study_months
SELECT month_start,
       CASE WHEN year(month_start) <= 2019 THEN 'train' WHEN year(month_start) <= 2022 THEN 'val'
            ELSE 'test' END AS split_name
FROM study_months
WHERE year(month_start) >= 1977
