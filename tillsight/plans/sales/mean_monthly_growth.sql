-- uses: monthly_sales
SELECT avg(growth_mom) AS mean_growth_mom FROM monthly_sales
