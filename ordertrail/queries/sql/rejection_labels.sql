-- The wording of each failed check, in the order in which reports list them.
SELECT * FROM (VALUES
    (1, 'Atribuição não primária'),
    (2, 'Data de atribuição anterior a 08/05/2025'),
    (3, 'Fuso horário fora da janela'),
    (4, 'Pedido fora do padrão ABR'),
    (5, 'País divergente'),
    (6, 'Moeda divergente'),
    (7, 'Artigo inválido')
) AS labels(place, reason)
