-- The 52 columns, restated so that the check does not lean on the library's own declarations.
-- A number is a text's length limit, and a question mark allows nulls.
SELECT tabela, len(specs) AS width, position::INT AS position, split_part(spec, ':', 1) AS column_name,
       rtrim(split_part(spec, ':', 2), '?') AS kind, suffix(spec, '?') AS nullable
FROM (
    SELECT tabela, specs, unnest(specs) AS spec, generate_subscripts(specs, 1) AS position
    FROM (SELECT tabela, regexp_split_to_array('id:bigint ' || listed, '\s+') AS specs FROM (VALUES
        ('categorias', 'nome:80 descricao:string?'),
        ('instrutores', 'nome:100 email:string especialidade:100 biografia:string?'),
        ('cursos', 'titulo:150 descricao:string? categoria_id:bigint instrutor_id:bigint preco:decimal(10,2)
                    carga_horaria:int nivel:string data_criacao:timestamp'),
        ('modulos', 'curso_id:bigint titulo:150 ordem:smallint descricao:string?'),
        ('aulas', 'modulo_id:bigint titulo:150 ordem:smallint duracao_minutos:smallint tipo:string'),
        ('alunos', 'nome:100 email:string data_nascimento:date data_cadastro:timestamp'),
        ('matriculas', 'aluno_id:bigint curso_id:bigint data_matricula:date data_conclusao:date? status:string
                        valor_pago:decimal(10,2)'),
        ('progresso_aulas', 'matricula_id:bigint aula_id:bigint concluida:boolean data_conclusao:timestamp?
                             tempo_assistido_minutos:int'),
        ('avaliacoes', 'matricula_id:bigint curso_id:bigint nota:smallint comentario:string? data_avaliacao:timestamp')
    ) declared(tabela, listed))
)
