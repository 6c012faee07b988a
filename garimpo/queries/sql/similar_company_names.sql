WITH words AS (
    SELECT *, count(*) OVER (PARTITION BY cnpj_basico) AS size
    FROM (SELECT DISTINCT cnpj_basico, unnest(string_split(upper(razao_social), ' ')) AS word FROM companies)
    WHERE word <> ''
)
SELECT a.cnpj_basico AS company_a, b.cnpj_basico AS company_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM words a JOIN words b ON a.word = b.word AND a.cnpj_basico < b.cnpj_basico
GROUP BY company_a, company_b, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
