SELECT cnpj, data_inicio_atividade, idade_anos, bucket_idade, capital_social, bucket_capital FROM described
