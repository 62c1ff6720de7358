-- Grouped expense categories flattened to ancestor names by depth.
WITH cl AS ({expense_category_closure}), g AS ({category_groups}),
lv AS (
  SELECT id,
    max(CASE WHEN depth - ancestor_distance = 1 THEN ancestor_name END) AS a1, max(CASE WHEN depth - ancestor_distance = 2 THEN ancestor_name END) AS a2,
    max(CASE WHEN depth - ancestor_distance = 3 THEN ancestor_name END) AS a3, max(CASE WHEN depth - ancestor_distance = 4 THEN ancestor_name END) AS a4,
    max(CASE WHEN depth - ancestor_distance = 5 THEN ancestor_name END) AS a5, max(CASE WHEN depth - ancestor_distance = 6 THEN ancestor_name END) AS a6,
    max(CASE WHEN depth - ancestor_distance = 7 THEN ancestor_name END) AS a7, max(CASE WHEN depth - ancestor_distance = 8 THEN ancestor_name END) AS a8,
    max(CASE WHEN depth - ancestor_distance = 9 THEN ancestor_name END) AS a9, max(CASE WHEN depth - ancestor_distance = 10 THEN ancestor_name END) AS a10,
    max(CASE WHEN depth - ancestor_distance = 11 THEN ancestor_name END) AS a11, max(CASE WHEN depth - ancestor_distance = 12 THEN ancestor_name END) AS a12,
    max(CASE WHEN depth - ancestor_distance = 13 THEN ancestor_name END) AS a13, max(CASE WHEN depth - ancestor_distance = 14 THEN ancestor_name END) AS a14,
    max(CASE WHEN depth - ancestor_distance = 15 THEN ancestor_name END) AS a15, max(CASE WHEN depth - ancestor_distance = 16 THEN ancestor_name END) AS a16
  FROM cl GROUP BY id
)
SELECT g.expense_category_id, g.name AS category_name, g.category_group, g.depth,
  CASE WHEN g.depth = 1 THEN g.name ELSE a1 END AS cat_lev1_name, CASE WHEN g.depth = 2 THEN g.name ELSE a2 END AS cat_lev2_name,
  CASE WHEN g.depth = 3 THEN g.name ELSE a3 END AS cat_lev3_name, CASE WHEN g.depth = 4 THEN g.name ELSE a4 END AS cat_lev4_name,
  CASE WHEN g.depth = 5 THEN g.name ELSE a5 END AS cat_lev5_name, CASE WHEN g.depth = 6 THEN g.name ELSE a6 END AS cat_lev6_name,
  CASE WHEN g.depth = 7 THEN g.name ELSE a7 END AS cat_lev7_name, CASE WHEN g.depth = 8 THEN g.name ELSE a8 END AS cat_lev8_name,
  CASE WHEN g.depth = 9 THEN g.name ELSE a9 END AS cat_lev9_name, CASE WHEN g.depth = 10 THEN g.name ELSE a10 END AS cat_lev10_name,
  CASE WHEN g.depth = 11 THEN g.name ELSE a11 END AS cat_lev11_name, CASE WHEN g.depth = 12 THEN g.name ELSE a12 END AS cat_lev12_name,
  CASE WHEN g.depth = 13 THEN g.name ELSE a13 END AS cat_lev13_name, CASE WHEN g.depth = 14 THEN g.name ELSE a14 END AS cat_lev14_name,
  CASE WHEN g.depth = 15 THEN g.name ELSE a15 END AS cat_lev15_name, CASE WHEN g.depth = 16 THEN g.name ELSE a16 END AS cat_lev16_name
FROM g JOIN lv ON lv.id = g.expense_category_id
