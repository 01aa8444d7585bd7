-- Users with decoded age band and occupation labels.
SELECT user_id, gender, age_code,
       CASE WHEN age_code IS NULL THEN NULL ELSE CASE age_code WHEN 1 THEN 'Under 18' WHEN 18 THEN '18-24' WHEN 25 THEN '25-34' WHEN 35 THEN '35-44'
       WHEN 45 THEN '45-49' WHEN 50 THEN '50-55' WHEN 56 THEN '56+'
       ELSE 'Unknown Age Range ' || CAST(age_code AS VARCHAR) END END AS age_band,
       occupation_code,
       CASE WHEN occupation_code IS NULL THEN NULL ELSE CASE occupation_code WHEN 0 THEN 'other or not specified' WHEN 1 THEN 'academic/educator' WHEN 2 THEN 'artist'
       WHEN 3 THEN 'clerical/admin' WHEN 4 THEN 'college/grad student' WHEN 5 THEN 'customer service'
       WHEN 6 THEN 'doctor/health care' WHEN 7 THEN 'executive/managerial' WHEN 8 THEN 'farmer'
       WHEN 9 THEN 'homemaker' WHEN 10 THEN 'K-12 student' WHEN 11 THEN 'lawyer' WHEN 12 THEN 'programmer'
       WHEN 13 THEN 'retired' WHEN 14 THEN 'sales/marketing' WHEN 15 THEN 'scientist' WHEN 16 THEN 'self-employed'
       WHEN 17 THEN 'technician/engineer' WHEN 18 THEN 'tradesman/craftsman' WHEN 19 THEN 'unemployed'
       WHEN 20 THEN 'writer' ELSE 'Unknown Occupation ' || CAST(occupation_code AS VARCHAR) END END AS occupation
FROM users
