-- uses: stg_users
SELECT email, count(email) AS duplicates FROM stg_users GROUP BY email HAVING duplicates > 1
