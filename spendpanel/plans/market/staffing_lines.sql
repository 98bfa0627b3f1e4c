-- uses: exact_amounts
SELECT * FROM exact_amounts WHERE main_area = 'Bemanning'
