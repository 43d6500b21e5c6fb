-- Prompt per question: preamble, optional context of the symbol's 10 latest feature rows, question.
WITH top AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rk FROM feat
),
lines AS (
    SELECT symbol, rk,
           'Date: ' || strftime(trade_date, '%Y-%m-%d') || ', Close: $' || coalesce(printf('%.2f', daily_close), 'nan')
           || ', Return: ' || coalesce(printf('%.2f', daily_return_pct), 'nan') || '%, '
           || CASE WHEN rsi_14 IS NOT NULL THEN 'RSI: ' || printf('%.1f', rsi_14) || ', ' ELSE '' END
           || CASE WHEN bb_position IS NOT NULL THEN 'BB Position: ' || printf('%.2f', bb_position) || ', ' ELSE '' END
           || chr(10) AS line
    FROM top WHERE rk <= 10
),
ctx AS (
    SELECT symbol, 'Recent data for ' || symbol || ':' || chr(10) || string_agg(line, '' ORDER BY rk) AS context
    FROM lines GROUP BY symbol
)
SELECT q.question_id, q.symbol,
       {ANALYST_PREAMBLE}
       || CASE WHEN q.symbol IS NULL THEN ''
               ELSE chr(10) || 'Context for ' || q.symbol || ':' || chr(10)
                    || coalesce(c.context, 'No data available for ' || q.symbol) || chr(10) END
       || chr(10) || 'User Question: ' || q.question || chr(10) || chr(10) || 'Analysis:' AS prompt
FROM analyst_questions q LEFT JOIN ctx c ON q.symbol = c.symbol
