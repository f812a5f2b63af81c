-- The statement folders of a default load, in load order.
SELECT ['포괄손익계산서', '포괄손익계산서-연결', '현금흐름표', '현금흐름표-연결',
        '손익계산서', '손익계산서-연결', '재무상태표', '재무상태표-연결'] AS names
