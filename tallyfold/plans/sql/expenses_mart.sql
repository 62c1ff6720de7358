-- Expense rows with category levels and inflation-adjusted dollars.
WITH t AS ({convert_to_usd}), lv AS ({category_levels}), f AS ({inflation_factors})
SELECT t.*, t.amount_usd / f.value AS amount_in_usd_adjusted, lv.category_name, lv.category_group, lv.depth AS category_depth,
  lv.cat_lev1_name, lv.cat_lev2_name, lv.cat_lev3_name, lv.cat_lev4_name, lv.cat_lev5_name, lv.cat_lev6_name, lv.cat_lev7_name,
  lv.cat_lev8_name, lv.cat_lev9_name, lv.cat_lev10_name, lv.cat_lev11_name, lv.cat_lev12_name, lv.cat_lev13_name,
  lv.cat_lev14_name, lv.cat_lev15_name, lv.cat_lev16_name, f.value
FROM t JOIN lv ON t.budget_object_id = lv.expense_category_id
LEFT JOIN f ON f.month = date_trunc('month', t.operation_date)
WHERE t.operation_type = 'EXPENSE'
