-- uses: recipe_members
SELECT order_id, array_to_string(members, ' + ') AS recipe FROM recipe_members
