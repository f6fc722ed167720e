-- uses: refresh_pnl_by_desk, fct_pnl_by_desk
WITH old_figures AS (FROM fct_pnl_by_desk), new_figures AS (FROM refresh_pnl_by_desk)
SELECT * FROM ({differing_figures})
