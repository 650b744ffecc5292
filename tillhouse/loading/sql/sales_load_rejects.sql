SELECT outcome AS reason, unnest(raw) FROM ${sale_outcomes} WHERE outcome <> 'inserted'
