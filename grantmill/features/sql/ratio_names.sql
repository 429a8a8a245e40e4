-- The 24 ratios in their order; the last eight are the history ratios.
SELECT ratio, place, place > 16 AS is_history
FROM unnest([
    'n_trabalhadores', 'volume_negocios', 'ativo_total', 'emprestimos_obtidos_passivo_cor',
    'emprestimos_obtidos_passivo_ncor', 'autonomia_financeira', 'ebitda_vn', 'resultado_liquido_vn',
    'alavancagem_financeira', 'vab_trabalhador', 'liquidez_geral', 'rentabilidade_capitais_proprios',
    'cmvmc_fornecedores', 'cmvmc_inventario', 'resultadoliquido_ativo', 'clientes_vn',
    'crescimento_vn', 'dsri', 'aqi', 'depi', 'sgai', 'lvgi', 'tata', 'mscore'
]) WITH ORDINALITY AS r(ratio, place)
