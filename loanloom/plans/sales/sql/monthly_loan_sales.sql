SELECT * FROM prior_sales
