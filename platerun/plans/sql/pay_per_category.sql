SELECT * FROM category_totals
