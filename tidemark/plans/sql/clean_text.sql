-- Normalised CV text per applicant.
SELECT applicant_id, CASE WHEN cv_pt IS NULL OR regexp_matches(cv_pt, '^\s*$') THEN 'vazio' ELSE trim(regexp_replace(regexp_replace(strip_accents(regexp_replace(lower(trim(cv_pt)), '[\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]', ' ', 'g')), '[^a-z0-9\s,]', '', 'g'), '\s+', ' ', 'g')) END AS cv_clean FROM applicants
